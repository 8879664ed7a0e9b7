"""Sales, cost and profit reports by period, geography, product, customer and sales force."""
