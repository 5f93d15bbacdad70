"""Tables maintained incrementally with Structured Streaming.

Events can arrive days late and CRM rows weeks late, and none may be dropped, so the jobs use no
watermarks. Every job produces the same table regardless of arrival order, batch boundaries or restarts.
"""
