"""The empirical-Bayes model: likelihoods, prior fitting and diagnostics."""
