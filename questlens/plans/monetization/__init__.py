"""Monetization analyses: revenue, spenders, shop items and ads.

A *purchase* is a valid 'purchase' event with a scalar `value`. Its amount is that value, or 0 if
it isn't numeric. Currency is ignored and negative amounts reduce revenue.
"""
