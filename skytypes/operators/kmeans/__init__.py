"""K-means initialization, training, cluster assignment and evaluation."""
