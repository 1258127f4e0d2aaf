"""Preparing a text corpus for language-model training, as Spark jobs.

* ``exact``       keep one of each group of equal texts
* ``simhash``     group near copies by SimHash fingerprints
* ``substrings``  cut out long passages that occur more than once
* ``phrases``     cut out runs of words that an earlier document has
* ``spelling``    group spelling variants under the common form of a word
* ``resampling``  draw documents that resemble a target text
* ``quality``     keep text that a language model of trusted text finds likely
* ``mixing``      sample documents so that sources, languages and topics get target shares
* ``packing``     fill training sequences of fixed length with tokenized documents
* ``chat``        rebuild conversations from event logs and format them for training
* ``webtext``     main text of web pages by page templates learnt per host
* ``urls``        allow or block web addresses by rules and learnt path templates
* ``topk``        exact nearest vectors by inner product
* ``queries``     each of them over a folder of Parquet tables
"""
