"""Batch pipeline stages. Each stage combines operators and publishes its outputs as one version of a folder."""
