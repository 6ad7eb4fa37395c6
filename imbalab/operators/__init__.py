"""DataFrame-to-DataFrame operators: profiles, correlation, sampling,
neighbours, oversampling, boosting and evaluation."""
