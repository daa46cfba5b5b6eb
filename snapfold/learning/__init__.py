"""Models trained on order history. Predictive models train only on data before a cutoff time."""
