"""PII detection in text: rules for unambiguous cases, and boosted trees over candidate spans for the rest."""
