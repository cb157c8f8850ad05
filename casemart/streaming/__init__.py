"""Streaming updates that apply new contacts and attributes to tables between refreshes.

Contacts can arrive weeks or years late and none may be dropped, so a watermark could never evict
state. Running aggregates are therefore kept in the stored tables rather than in executor state.
"""
