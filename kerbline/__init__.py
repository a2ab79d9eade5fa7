"""Kerbline: imports, deployment cycles, QR code reports and analytics for shared-vehicle fleets.

Crews put vehicles on the street (deployments), customers ride them, and crews collect them
(pickups). The packages build on each other in this order:

runtime     the session, folders, shared scratch space and size estimates
functions   column expressions: distances, UTC calendar arithmetic, CSV values
operators   general DataFrame operators that stay balanced when one key is very large
sources     CSV files in a bucket, input folders and stored tables
plans       the core transformations: parsing, merging, cycles and reports
analytics   audits and measures of the fleet, its revenue and its geography
models      fitted tariffs, forecasts and scores
jobs        batch entry points that read and write tables
streaming   entry points that keep tables current from streams
queries     every job and analysis as a function of a session and a data folder

The optional package ``llm`` prepares text corpora. It uses ``runtime`` and ``operators`` only.
"""

__version__ = "0.2.0"
