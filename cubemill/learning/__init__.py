"""Price series models: forecasting, estimation, clustering, factors and structural breaks."""
