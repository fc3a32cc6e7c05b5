"""Operator-tunable settings (the TOML files in this package) and static feed metadata."""
