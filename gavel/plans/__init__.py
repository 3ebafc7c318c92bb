"""The jobs a user runs: entity scores, feature marts, splits, reports and publishing."""
