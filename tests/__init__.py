"""Tests that check the library against plain SQL, brute-force implementations and worked examples."""
