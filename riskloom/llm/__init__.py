"""Training-data jobs over text, embeddings, web pages and chats."""
