"""starmart: a Spark-native song-play warehouse.

Loads an app's JSON listening log and a song catalog into typed staging tables,
derives a star schema (the ``songplays`` fact and the ``users``, ``songs``,
``artists`` and ``time`` dimensions), checks it, and answers analytic questions
over it. Everything runs as Spark DataFrame plans; see the README for the
module map.
"""

__all__ = ["schema", "session"]
