"""Relational building blocks.

- ``relations``  whole-row dedup, the person-unit and unit-damage pairings,
  semi joins against bounded top-N lists
- ``ranking``    deterministic top-N, rank bands, best per group, arg max,
  rows at the maximum and distributed numbering of a whole table
- ``profiling``  column NULL/placeholder profiles, repeat-row profiles and
  key conflicts
"""
