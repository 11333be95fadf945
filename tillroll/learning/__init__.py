"""Models trained on purchase history: customer clustering, repurchase prediction and recommendations."""
