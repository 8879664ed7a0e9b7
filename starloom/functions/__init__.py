"""Scalar and aggregate expressions built as Spark SQL strings.

Tables have up to fifty columns. A SQL string needs a single JVM call per column, whereas the
equivalent ``Column`` expression tree needs one call per node.
"""
