"""Baselines and models of drug response, fitted on the benchmark."""
