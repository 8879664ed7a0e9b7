"""Advanced analytics: hierarchies, sketches, forecasting, classification and segmentation."""
