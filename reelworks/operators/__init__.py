"""DataFrame transformations that do not depend on the warehouse or the current time.

Operators that reuse an intermediate result materialize it in scratch storage, so calling them runs Spark jobs eagerly.
"""
