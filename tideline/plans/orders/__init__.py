"""Orders: flattened order documents, revenue allocation and order history."""
