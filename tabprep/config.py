"""Settings and defaults for every stage, and the configuration file loader."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

ALGORITHMS = ("logistic_regression", "random_forest", "svm")

# Maps Spark type names to the dtypes used in rules and reports.
DTYPE_ALIASES = {
    "double": "float64",
    "bigint": "int64",
    "string": "object",
    "boolean": "bool",
}


def feature_names(n_features: int) -> list[str]:
    """Return default column names for an unnamed feature matrix."""
    return [f"feature_{index}" for index in range(n_features)]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for one column. ``None`` means no constraint; bounds are inclusive."""

    column_name: str
    expected: bool = False
    expected_dtype: str | None = None
    required: bool = False
    min_value: float | None = None
    max_value: float | None = None


@dataclass(frozen=True)
class InputSchema:
    """Columns to load from input files: numeric features and an integer or string target.

    Fields set to ``None`` are inferred from the files.
    """

    features: tuple[str, ...] | None = tuple(feature_names(20))
    target: str = "target"
    text_target: bool | None = False


@dataclass(frozen=True)
class GeneratorSettings:
    """Synthetic dataset settings. Features that are neither informative nor redundant are noise."""

    n_samples: int = 10_000
    n_features: int = 20
    n_informative: int = 15
    n_redundant: int = 5
    n_classes: int = 3
    random_state: int = 42

    def __post_init__(self) -> None:
        _require(
            self.n_samples >= 0 and self.n_redundant >= 0,
            "n_samples and n_redundant must not be negative",
        )
        _require(
            self.n_informative + self.n_redundant <= self.n_features,
            "n_features is too small",
        )
        _require(
            1 <= self.n_classes <= 2**self.n_informative / 2,
            "n_informative is too small for n_classes",
        )


@dataclass(frozen=True)
class ValidationSettings:
    """Thresholds and flags for the data quality checks.

    With ``signed_drift``, the drift score's denominator is the signed baseline mean, so a column with a negative
    baseline mean is never flagged as drifted. Otherwise the denominator is the absolute value of that mean.
    """

    drift_threshold: float = 0.1
    signed_drift: bool = True
    anomaly_threshold: float = 0.05
    missing_value_threshold: float = 0.1
    min_samples: int = 1_000
    max_samples: int = 100_000
    completeness_check: bool = True
    range_check: bool = True
    distribution_check: bool = True
    uniqueness_check: bool = False
    id_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require(
            bool(self.id_columns) or not self.uniqueness_check,
            "uniqueness_check needs id_columns",
        )


@dataclass(frozen=True)
class PreparationSettings:
    """Train/test split and scaling settings. With ``strict``, a class too small to split is an error."""

    test_size: float = 0.2
    random_state: int = 42
    scale_features: bool = True
    target_column: str = "target"
    strict: bool = False

    def __post_init__(self) -> None:
        _require(0 < self.test_size < 1, "test_size must lie strictly between 0 and 1")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings. ``max_bins`` is the number of bins per feature used to find candidate splits."""

    n_estimators: int = 100
    max_depth: int = 10
    min_samples_split: int = 5
    min_samples_leaf: int = 2
    max_bins: int = 32
    random_state: int = 42


@dataclass(frozen=True)
class SvmSettings:
    """Support vector classifier settings. ``n_landmarks`` is the rank of the RBF kernel approximation."""

    kernel: str = "rbf"
    C: float = 1.0
    gamma: float | str = "scale"
    n_landmarks: int = 256
    max_iter: int = 100
    random_state: int = 42

    def __post_init__(self) -> None:
        _require(self.kernel in ("rbf", "linear"), "kernel must be 'rbf' or 'linear'")
        _require(
            self.gamma in ("scale", "auto") or not isinstance(self.gamma, str),
            "gamma is not understood",
        )
        _require(self.C > 0, "C must be positive")


@dataclass(frozen=True)
class LogisticSettings:
    """Multinomial logistic regression settings. The optimum is unique, so ``random_state`` does not affect the fit."""

    C: float = 1.0
    max_iter: int = 1_000
    random_state: int = 42

    def __post_init__(self) -> None:
        _require(self.C > 0, "C must be positive")


@dataclass(frozen=True)
class ModelSettings:
    """The algorithm to train. ``unsupported`` lists configured hyperparameters that are not implemented."""

    name: str = "classifier"
    algorithm: str = "random_forest"
    random_forest: ForestSettings = ForestSettings()
    svm: SvmSettings = SvmSettings()
    logistic_regression: LogisticSettings = LogisticSettings()
    unsupported: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require(
            self.algorithm in ALGORITHMS,
            f"algorithm must be one of {', '.join(ALGORITHMS)}",
        )


@dataclass(frozen=True)
class RetrySettings:
    """Retry count and delay for failed pipeline stages."""

    retries: int = 2
    retry_delay_s: float = 300.0


@dataclass(frozen=True)
class Config:
    """Settings for all stages. ``features`` lists the columns used for training, in input order.

    The features and target type are inferred from the input files unless set explicitly.
    """

    rules: tuple[ColumnRule, ...] = ()
    features: tuple[str, ...] | None = None
    text_target: bool | None = None
    generator: GeneratorSettings = GeneratorSettings()
    validation: ValidationSettings = ValidationSettings()
    preparation: PreparationSettings = PreparationSettings()
    model: ModelSettings = ModelSettings()
    retry: RetrySettings = RetrySettings()

    @property
    def layout(self) -> InputSchema:
        return InputSchema(
            self.features, self.preparation.target_column, self.text_target
        )

    @property
    def stream_features(self) -> tuple[str, ...]:
        """The configured features, or the defaults, since a stream needs its schema before any file arrives."""
        return self.features or InputSchema.features

    @classmethod
    def from_dict(cls, raw_config: Mapping[str, Any]) -> Config:
        """Build a config from a mapping. Settings within a section take precedence over top-level ones."""

        def get_section(*path: str) -> dict[str, Any]:
            merged, level = dict(raw_config), raw_config
            for name in path:
                level = level.get(name) or {}
                merged.update(level)
            return merged

        check_flags = {
            check["name"]: check.get("enabled", True)
            for check in raw_config.get("quality_checks") or ()
        }
        preparation = {
            **get_section("schema", "feature_types"),
            **get_section("preprocessing"),
        }
        return cls(
            rules=_parse_column_rules(get_section("schema")),
            features=tuple(preparation.get("numeric_features") or ()) or None,
            text_target={"text": True, "integer": False}.get(
                preparation.get("target_type")
            ),
            generator=_build_settings(GeneratorSettings, get_section("data_source")),
            validation=_build_settings(
                ValidationSettings,
                {**get_section("validation", "numeric_constraints"), **check_flags},
            ),
            preparation=_build_settings(PreparationSettings, preparation),
            model=_parse_model_settings(get_section("model")),
            retry=_build_settings(RetrySettings, get_section("retry")),
        )

    @classmethod
    def from_files(cls, *paths: str) -> Config:
        """Load local YAML or JSON files. Later files override the top-level keys of earlier ones."""
        raw_config: dict[str, Any] = {}
        for path in paths:
            raw_config.update(_parse(Path(path)))
        return cls.from_dict(raw_config)


def _parse(path: Path) -> Mapping[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"reading {path} needs PyYAML; a .json file works without it"
        ) from error
    return yaml.safe_load(text) or {}


def _build_settings(settings_cls: type, values: Mapping[str, Any]) -> Any:
    kwargs = {
        field.name: values[field.name]
        for field in fields(settings_cls)
        if field.name in values
    }
    return settings_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in kwargs.items()
        }
    )


def _parse_column_rules(schema: Mapping[str, Any]) -> tuple[ColumnRule, ...]:
    expected = schema.get("expected_columns") or ()
    required = schema.get("required_columns") or ()
    dtypes = schema.get("expected_dtypes") or {}
    ranges = schema.get("value_ranges") or {}
    return tuple(
        ColumnRule(
            column_name=name,
            expected=name in expected,
            expected_dtype=DTYPE_ALIASES.get(dtypes.get(name), dtypes.get(name)),
            required=name in required,
            min_value=ranges.get(name, {}).get("min"),
            max_value=ranges.get(name, {}).get("max"),
        )
        for name in dict.fromkeys([*expected, *required, *dtypes, *ranges])
    )


def _parse_model_settings(section: Mapping[str, Any]) -> ModelSettings:
    settings_classes = {
        "random_forest": ForestSettings,
        "svm": SvmSettings,
        "logistic_regression": LogisticSettings,
    }
    values, unsupported = dict(section), []
    for algorithm, settings_cls in settings_classes.items():
        hyperparameters = (section.get("hyperparameters") or {}).get(algorithm) or {}
        values[algorithm] = _build_settings(settings_cls, hyperparameters)
        unsupported += [
            f"{algorithm}.{name}"
            for name in hyperparameters
            if not hasattr(values[algorithm], name)
        ]
    return _build_settings(ModelSettings, {**values, "unsupported": unsupported})
