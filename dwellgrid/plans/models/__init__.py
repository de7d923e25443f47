"""Model fitting, forecasting, clustering and segmentation on presence and signal data."""
