"""MLlib pipelines for churn, revenue and segmentation."""
