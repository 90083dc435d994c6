"""Readers that turn raw feed tables into typed tables."""
