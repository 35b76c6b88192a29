"""martwright: shop analytics marts, checks and metric rollups as Spark jobs.

The library turns landed customer, order and payment records into staged
tables, customer and order marts and a monthly segment report; scores rows
within groups; rolls metric tables up through a layered model graph; parses
fetched JSON payloads; and checks every table it builds.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work is
partitioned across the cluster.
"""

__version__ = "0.1.0"
