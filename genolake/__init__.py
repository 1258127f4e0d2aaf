"""genolake: keep a local collection of genome assemblies in step with an upstream catalog.

Every job is a Spark DataFrame plan.  The catalog, the taxonomy names, the listing of held
files and the remote source are tables; the work of comparing them (what is current,
missing or stale), fetching and unpacking the missing genomes, and naming and storing
them by species runs as joins, aggregations and Arrow-batched Python tasks on executors.

Sub-packages:

* ``functions``  column expressions: text cleaning, accession parsing, file naming
* ``sources``    readers for the catalog, taxonomy, species list, held files, remote source
* ``operators``  DataFrame-to-DataFrame steps: catalog, selection, inventory, reconcile,
                 transfer, rename, payloads
* ``sinks``      writers: versioned tables, the transfer manifest, species-partitioned
                 payloads and the FASTA folder export
* ``plans``      whole runs: refresh the catalog, report status, sync the collection
* ``streaming``  the arrival stream of remote genome objects
* ``jobs``       ready-made entry points over a folder of input tables
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (listing, fetching, unpacking,
# exporting) are shipped with the task by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
