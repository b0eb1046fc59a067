"""Models trained on the feeds: pricing, segmentation, risk, forecasting and code imputation."""
