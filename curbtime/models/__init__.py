"""Duration models: training, evaluation, tuning, storage, scoring and explanation."""
