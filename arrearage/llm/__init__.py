"""Operators that turn crawled text into training data: dedupe, filter, scan, shard, pack."""
