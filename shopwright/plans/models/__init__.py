"""Models for cancellation risk, ratings, segmentation, recommendations and demand forecasting."""
