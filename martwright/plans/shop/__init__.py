"""Web shop sales reports: customers, products, trends and invoices."""
