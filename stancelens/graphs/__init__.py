"""Graph algorithms implemented as iterative joins.

Adjacency lists are never collected, so even a hub with a third of all edges creates no oversized
row. Each iteration is checkpointed to a table, so the job can recover from executor loss.
"""
