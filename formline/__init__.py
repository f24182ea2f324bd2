"""formline: match-history analytics on Spark.

Turns captured web pages of football statistics into a typed match log,
cleans the log into model features (canonical names, integer codes, win
labels, rolling form over each club's previous matches), splits it in time
order and scores a random-forest win classifier.  Every step is a
DataFrame-to-DataFrame operator, so the whole chain is one lazy Spark plan.
"""

__all__ = ["session"]
