"""Music-listening analytics on Spark.

The package loads listen logs (newline-delimited JSON landing files, or a
received log whose track metadata is still JSON text) into a star schema
(fact ``listens`` plus ``users``, ``artists``, ``albums`` and ``tracks``) and
answers engagement questions over the fact: heaviest users, listeners on a
day, each user's first song and busiest days, daily and rolling active users,
and their approximate counterparts for very large data.

Every operation is a function over Spark DataFrames.  Library code never
creates a session; callers pass a session and paths.  Only results of bounded
size reach the driver, such as totals or the dates that an update touches.
"""

__version__ = "0.1.0"
