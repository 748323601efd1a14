"""Structured Streaming versions of the dispatch jobs."""

__all__ = [
    
    
]
