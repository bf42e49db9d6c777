"""Tests for the library. All reviews, requests and models defined in them are synthetic."""
