"""Trade orders: sales marts, summaries and customer accounts."""
