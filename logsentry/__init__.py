"""logsentry: web-firewall log analytics on Spark.

Batch and streaming jobs that answer three defensive questions over WAF access
and attack logs:

* which requests are directory-traversal attempts (signature and random forest),
* which clients behave like reconnaissance scanners (five-minute client profiles
  scored by an autoencoder),
* which clients come from rented servers (IP to network-owner lookup).

Everything is expressed as DataFrame transformations so that Catalyst can push
filters into the scans, prune columns and plan the shuffles.
"""

__all__ = ["clock", "session"]
