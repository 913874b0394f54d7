"""Machine learning on the network: scoring, regression, segmentation and embeddings."""
