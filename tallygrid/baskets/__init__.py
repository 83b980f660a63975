"""Market basket analysis: order contents and products that are bought together."""
