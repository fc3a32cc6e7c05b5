"""ML models. In each module, ``train`` saves a model to a directory and ``predict`` needs only that directory."""
