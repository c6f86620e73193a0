"""Gold tables from models trained on valid sales: segments, repurchase scores and forecasts."""
