"""Models trained on the graph. Each model is saved after training and loaded for inference."""
