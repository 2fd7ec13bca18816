"""K-means clustering of trip endpoints in raw degrees, with silhouette scoring."""
