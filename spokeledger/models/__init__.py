"""Models trained on ride data: tariffs, demand, debt risk, rider retention and rider segments.

Each model aggregates the fact data in a single pass and iterates only over the aggregates. The
fitted model is a column expression, so scoring is a simple projection.
"""
