"""The nightly pipeline from the landing zone through Bronze and Silver to Gold."""
