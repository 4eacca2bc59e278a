"""Check that task retries do not change results, even if rows arrive in a different order."""

import pytest

from tabprep.llm.repeats import remove_repeats
from tabprep.llm.simhash import near_duplicate_groups
from tests.llm.support import TextGenerator, documents
from tests.test_task_failures import inject_task_failure


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats])
def test_deduplication_is_deterministic_under_task_retries(spark, operator):
    text_gen = TextGenerator()
    originals = [text_gen.text(400) for _ in range(10)]
    df = documents(
        spark,
        [
            f"{text} {text_gen.text(index % 3)}"
            for index, text in enumerate(originals * 4)
        ],
    )
    assert sorted(operator(inject_task_failure(df.repartition(5))).collect()) == sorted(
        operator(df).collect()
    )
