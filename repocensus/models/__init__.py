"""Models trained on listings: build tool prediction, issue likelihood and stack clustering."""
