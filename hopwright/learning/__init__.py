"""Graph learning: vertex classification, attribute regression, link prediction and embeddings."""
