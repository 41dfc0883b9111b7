"""Neighbourhood-level urban well-being indicators, scaled from 0 to 1, where higher is better."""
