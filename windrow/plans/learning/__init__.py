"""Jobs that train a model, save it and run inference with the saved model."""
