"""Business reports over silver: results, customers, counterparties, taxes and document history."""
