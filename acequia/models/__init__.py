"""Models trained on the tables: classification, reading estimation, segmentation and anomaly scoring."""
