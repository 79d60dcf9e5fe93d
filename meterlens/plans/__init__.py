"""Named analyses. Each takes a session and a data set's folder and returns one DataFrame.

Beside each module, ``*_sql`` states the same results as plain DuckDB SQL, without regard to scale.
The statements are the analyses' specification, and the tests hold the two against each other.
"""
