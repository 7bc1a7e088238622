"""Every job as a function of a session and a folder of input tables, returning its result.

Jobs that write do so in the `workspace` given, or else in a new one under the shared folder.
Beside each module, `<module>_sql` states in DuckDB SQL what its queries return, wherever SQL can.
The tests compare the two.
"""

AREAS = (
    "loading",
    "history",
    "routes",
    "quality",
    "features",
    "profiling",
    "forecasts",
    "anomalies",
)
