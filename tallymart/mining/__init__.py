"""Transaction log mining: entity resolution, basket analysis, segmentation and prediction."""
