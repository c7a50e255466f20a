"""Models trained on warehouse data. Predictive models train on data before `HOLDOUT_START` and score the rest."""

HOLDOUT_START = "2024-03-01"
