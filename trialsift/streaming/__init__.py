"""Streaming queries that update results incrementally as records and updates arrive.

Each ``follow_*`` function takes a streaming DataFrame and an ``output`` folder, which holds the
checkpoint and the published result. Calling it again with the same folder resumes from the
checkpoint. The query processes all available data and stops, unless a trigger ``interval`` is set.
"""
