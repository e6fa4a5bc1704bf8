"""Structured Streaming side: durable state tables and the real-time ad-click job."""
