"""Statistical models. Spark aggregates the data to bounded-size statistics before solving."""
