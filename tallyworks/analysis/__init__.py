"""Vote shares, winners, swings and other metrics derived from election results."""
