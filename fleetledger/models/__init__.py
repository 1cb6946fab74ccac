"""Models trained on fleet history. Each job saves its model under ``output`` and scores with the saved model."""
