"""Operations that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames. Text columns travel to
the tasks as UTF-8 bytes in Arrow batches and are worked on there with numpy;
Spark does the partitioning, shuffling, joining and recovery.
"""
