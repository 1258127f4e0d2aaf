"""DataFrame-to-DataFrame steps of the collection jobs.

* ``catalog``    one consistent row per accession, species names, audits of the catalog
* ``selection``  the species selection and the wanted set
* ``inventory``  genome files held, their accessions and copies
* ``reconcile``  held against wanted: current, new and old; pruning lists; summaries
* ``transfer``   remote locations, the manifest, fetching, routing of arrived files
* ``payloads``   gzip checks and decompression on executors
* ``assembly``   statistics of genomes, and those unlike the rest of their species
* ``sequences``  species told by the bases alone, places of marker sequences
* ``alike``      groups of nearly alike genomes, each with one that stands for it
* ``rename``     canonical file names, rename plans and their clashes
"""
