"""Operators that prepare text corpora for language-model training.

Each module holds one operator of DataFrames and the job that applies it to the
landed tables.  Nothing else in the package imports this one.

* ``secrets``        -- credentials in texts, judged by guessing cost.
* ``languages``      -- language identification by compression.
* ``near_copies``    -- exact join of similar shingle sets and its groups.
* ``chat``           -- budgeted training windows of conversations.
* ``repeats``        -- removal of long byte strings that occur elsewhere.
* ``mixing``         -- mixing sources to target weights over output shards.
* ``neighbours``     -- approximate nearest neighbours on a neighbour graph.
* ``url_lists``      -- captures judged by the URL lists of their day.
* ``pieces``         -- SentencePiece merge vocabularies.
* ``quality``        -- line cleaning and document rejection.
* ``vector_codes``   -- vectors as short codes, in whole numbers.
* ``infilling``      -- fill-in-the-middle texts by a piece table.
* ``toxicity``       -- toxic documents by subword vectors.
"""
