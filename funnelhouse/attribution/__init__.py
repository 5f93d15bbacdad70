"""Attribution of orders to marketing channels."""
